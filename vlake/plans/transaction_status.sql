-- Current state of every transaction in the log.
with t as (select distinct * from txlog),
g as (
  select transaction_id,
         case when bool_or(status = 'committed') then 'committed'
              when bool_or(status = 'rolled_back') then 'rolled_back' else 'active' end as status,
         min(created_at) as created_at,
         max(created_at) filter (where description is not null) as dmax
  from t group by transaction_id
)
select g.transaction_id, g.status, g.created_at,
       (select min(created_by) from t where t.transaction_id = g.transaction_id and t.created_at = g.created_at) as created_by,
       (select max(terminated_at) from t where t.transaction_id = g.transaction_id
          and t.status in ('committed', 'rolled_back')) as terminated_at,
       (select min(terminated_by) from t where t.transaction_id = g.transaction_id
          and t.status in ('committed', 'rolled_back')
          and t.terminated_at = (select max(terminated_at) from t x where x.transaction_id = g.transaction_id
                                 and x.status in ('committed', 'rolled_back'))) as terminated_by,
       (select min(description) from t where t.transaction_id = g.transaction_id
          and t.description is not null and t.created_at = g.dmax) as description
from g
