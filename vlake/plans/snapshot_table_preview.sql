-- First 20 rows of the blood-tissue snapshot's biosample view with its counts.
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
),
r0 as (select * from lb where lower(trim(tissue)) = 'blood'),
b as (
  select row_id from lb where row_id in (select row_id from r0)
     or sample_id in (select derived_from from r0 where derived_from is not null)
),
v as (select * from biosample where row_id in (select row_id from b)),
c as (select count(*)::bigint as total_row_count,
             count(*) filter (where read_count > 100000000)::bigint as filtered_row_count from v)
select p.row_id, p.sample_id, p.tissue, p.read_count, c.total_row_count, c.filtered_row_count
from (select * from v where read_count > 100000000 order by sample_id, row_id limit 20) p, c
