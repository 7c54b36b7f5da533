-- Deletion jobs of the condition table, newest first, without those rolled back: numbers 6 to 15.
select transaction_id, max(deleted_at) as entry_timestamp, count(distinct row_id)::bigint as rows_deleted
from tombstone
where table_name = 'condition_occurrence' and transaction_id is not null and transaction_id not in (
  select transaction_id from txlog where transaction_id is not null group by 1
  having bool_or(status = 'rolled_back') and not bool_or(status = 'committed'))
group by transaction_id order by entry_timestamp desc, transaction_id limit 10 offset 5
