-- Raw rows and tombstones written by rolled-back transactions.
with rb as (
  select transaction_id from txlog group by transaction_id
  having bool_or(status = 'rolled_back') and not bool_or(status = 'committed')
)
select 'row' as kind, 'person' as table_name, row_id, transaction_id from person
where transaction_id in (select transaction_id from rb)
union all select 'row', 'condition_occurrence', row_id, transaction_id from condition_occurrence
where transaction_id in (select transaction_id from rb)
union all select 'row', 'biosample', row_id, transaction_id from biosample
where transaction_id in (select transaction_id from rb)
union all select distinct 'tombstone', table_name, row_id, transaction_id from tombstone
where transaction_id in (select transaction_id from rb)
