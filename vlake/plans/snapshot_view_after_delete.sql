-- Condition rows live at the start of 2022, as stored, and whether a later look finds them deleted.
with known as (select distinct transaction_id from txlog where transaction_id is not null),
counts as (
  select distinct transaction_id from txlog where status = 'committed' and terminated_at <= timestamptz '2022-01-01 00:00:00+00' and transaction_id is not null),
hidden as (select transaction_id from known except select transaction_id from counts),
dead as (
  select row_id from tombstone where table_name = 'condition_occurrence'
    and (transaction_id is null or transaction_id not in (select transaction_id from hidden)))
select c.row_id, condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_end_date,
  condition_type_concept_id, condition_status, condition_source_value,
  c.row_id in (select row_id from tombstone where table_name = 'condition_occurrence'
    and transaction_id in (select transaction_id from txlog where status = 'committed' and transaction_id is not null)) as deleted_since
from condition_occurrence c
where (transaction_id is null or transaction_id not in (select transaction_id from hidden)) and row_id not in (select row_id from dead)
