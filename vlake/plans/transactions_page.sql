-- Transactions 21-30 of the list, newest first.
with t as (select distinct * from txlog),
g as (
  select transaction_id,
         case when bool_or(status = 'committed') then 'committed'
              when bool_or(status = 'rolled_back') then 'rolled_back' else 'active' end as status,
         min(created_at) as created_at
  from t group by transaction_id
),
s as (
  select g.*, (select min(created_by) from t where t.transaction_id = g.transaction_id
               and t.created_at = g.created_at) as created_by,
         row_number() over (order by g.created_at desc, g.transaction_id asc) as position
  from g
)
select position::bigint as position, transaction_id, status, created_at, created_by from s
where position > 20 and position <= 30
