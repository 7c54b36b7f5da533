-- Rows an open transaction's own writes add to or remove from its view.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
open_tx as (
  select distinct transaction_id from txlog
  where transaction_id is not null and transaction_id not in
    (select transaction_id from txlog where status in ('committed', 'rolled_back'))
),
raw as (
  select 'person' as table_name, row_id, transaction_id from person
  union all select 'condition_occurrence', row_id, transaction_id from condition_occurrence
  union all select 'biosample', row_id, transaction_id from biosample
),
eff as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
committed_view as (
  select r.table_name, r.row_id from raw r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and not exists (select 1 from eff e where e.table_name = r.table_name and e.row_id = r.row_id)
),
own_view as (
  select o.transaction_id, r.table_name, r.row_id
  from open_tx o, raw r
  where (r.transaction_id is null or r.transaction_id = o.transaction_id
         or r.transaction_id not in (select transaction_id from hidden))
    and not exists (select 1 from tombstone t
                    where t.table_name = r.table_name and t.row_id = r.row_id
                      and (t.transaction_id is null or t.transaction_id = o.transaction_id
                           or t.transaction_id not in (select transaction_id from hidden)))
),
cv as (select o.transaction_id, c.table_name, c.row_id from open_tx o, committed_view c)
(select transaction_id, table_name, row_id, 'added' as change from
  (select * from own_view except select * from cv))
union all
(select transaction_id, table_name, row_id, 'removed' as change from
  (select * from cv except select * from own_view))
