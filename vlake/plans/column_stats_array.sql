-- Element counts of index_file_refs over live biosample rows.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lb as (
  select * from biosample r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'biosample')
)
select v as value, count(*)::bigint as count from (select unnest(index_file_refs) as v from lb)
group by v
