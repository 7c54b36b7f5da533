-- Per table: tombstones, effective ones, ones waiting on a hidden transaction, repeats and dangling ones.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
raw as (
  select 'person' as table_name, row_id from person
  union all select 'condition_occurrence', row_id from condition_occurrence
  union all select 'biosample', row_id from biosample
),
t as (
  select table_name, row_id,
         transaction_id is null or transaction_id not in (select transaction_id from hidden) as eff
  from tombstone
),
per_row as (
  select t.table_name, t.row_id, count(*) as n, count(*) filter (where eff) as n_eff,
         count(*) filter (where not eff) as n_wait,
         not exists (select 1 from raw r where r.table_name = t.table_name and r.row_id = t.row_id) as dangling
  from t group by t.table_name, t.row_id
)
select table_name, sum(n)::bigint as tombstones, sum(n_eff)::bigint as effective, sum(n_wait)::bigint as waiting,
       sum(greatest(n_eff - 1, 0))::bigint as repeated,
       sum(case when dangling then n else 0 end)::bigint as dangling
from per_row group by table_name
