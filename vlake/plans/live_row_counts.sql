-- Live rows per dataset table.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
raw as (
  select 'person' as table_name, row_id, transaction_id from person
  union all select 'condition_occurrence', row_id, transaction_id from condition_occurrence
  union all select 'biosample', row_id, transaction_id from biosample
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lv as (
  select r.table_name, r.row_id from raw r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and not exists (select 1 from tombs t where t.table_name = r.table_name and t.row_id = r.row_id)
)
select n.table_name, count(lv.row_id)::bigint as row_count
from (values ('person'), ('condition_occurrence'), ('biosample')) n(table_name)
left join lv on lv.table_name = n.table_name
group by n.table_name
