-- Per open transaction: rows whose key was written by a later commit.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
raw as (
  select 'person' as table_name, cast(person_id as varchar) as k, row_id, transaction_id from person
  union all select 'condition_occurrence', cast(condition_occurrence_id as varchar), row_id, transaction_id
  from condition_occurrence
  union all select 'biosample', sample_id, row_id, transaction_id from biosample
),
live as (
  select * from raw r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and not exists (select 1 from tombs t where t.table_name = r.table_name and t.row_id = r.row_id)
),
open_tx as (
  select transaction_id, min(created_at) as start from txlog group by transaction_id
  having not bool_or(status in ('committed', 'rolled_back'))
),
done as (select transaction_id, max(terminated_at) as done from txlog where status = 'committed'
         group by transaction_id),
later as (select l.table_name, l.k, d.done from live l join done d using (transaction_id)),
c as (
  select o.transaction_id, count(distinct (r.table_name, r.row_id)) as n
  from open_tx o join raw r on r.transaction_id = o.transaction_id
  where exists (select 1 from later x where x.table_name = r.table_name and x.k = r.k and x.done > o.start)
  group by o.transaction_id
)
select o.transaction_id, coalesce(c.n, 0)::bigint as conflicts, coalesce(c.n, 0) = 0 as can_commit
from open_tx o left join c using (transaction_id)
