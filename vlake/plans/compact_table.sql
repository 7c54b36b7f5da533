-- Raw rows and tombstones kept by compaction.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
rb as (
  select transaction_id from txlog group by transaction_id
  having bool_or(status = 'rolled_back') and not bool_or(status = 'committed')
),
raw as (
  select 'person' as table_name, row_id, transaction_id from person
  union all select 'condition_occurrence', row_id, transaction_id from condition_occurrence
  union all select 'biosample', row_id, transaction_id from biosample
),
kept as (
  select * from raw r
  where not exists (select 1 from tombs t where t.table_name = r.table_name and t.row_id = r.row_id)
    and (r.transaction_id is null or r.transaction_id not in (select transaction_id from rb))
)
select 'row' as kind, table_name, row_id, transaction_id from kept
union all
select distinct 'tombstone', t.table_name, t.row_id, t.transaction_id from tombstone t
where t.transaction_id in (select transaction_id from hidden)
  and t.transaction_id not in (select transaction_id from rb)
  and exists (select 1 from kept k where k.table_name = t.table_name and k.row_id = t.row_id)
