-- Tombstones added by the delete requests, in request order.
with lines as (select distinct * from landing where strategy = 'delete'),
ord as (select request_id, min(landed_at) as first from lines group by request_id),
req as (select distinct request_id, target_table as table_name, line as row_id from lines),
raw as (
  select 'person' as table_name, row_id from person
  union all select 'condition_occurrence', row_id from condition_occurrence
  union all select 'biosample', row_id from biosample
),
unknown as (
  select distinct r.request_id from req r
  where not exists (select 1 from raw w where w.table_name = r.table_name and w.row_id = r.row_id)
),
valid as (
  select r.*, o.first from req r join ord o using (request_id)
  where request_id not in (select request_id from unknown)
    and not exists (select 1 from tombstone t where t.table_name = r.table_name and t.row_id = r.row_id)
)
select table_name, row_id, arg_min(request_id, (first, request_id)) as request_id
from valid group by table_name, row_id
