-- Combined-ingest rows with file requests replaced by loaded file ids.
with rows as (
  select distinct on (request_id, file_name, line_no) request_id, file_name, line_no, line::json as j
  from landing
  where strategy = 'append' and target_table = 'biosample' and format = 'json'
    and json_valid(line) and json_type(line::json) = 'OBJECT'
),
cells as (
  select request_id, file_name, line_no, -1 as pos, j -> '$.vcf_file_ref' as c from rows
  union all
  select request_id, file_name, line_no, generate_subscripts(from_json(j -> '$.index_file_refs', '["json"]'), 1),
         unnest(from_json(j -> '$.index_file_refs', '["json"]')) from rows
  where json_type(j, '$.index_file_refs') = 'ARRAY'
),
obj_rows as (select distinct request_id, file_name, line_no from cells where json_type(c) = 'OBJECT'),
ok as (
  select * from load_history where state = 'succeeded' and file_id is not null
),
best as (
  select target_path, min(file_id) as file_id from ok o
  where load_time = (select max(load_time) from ok x where x.target_path = o.target_path)
  group by target_path
),
res as (
  select c.*, json_type(c.c) = 'OBJECT' as is_obj,
         case when json_type(c.c) = 'OBJECT' then b.file_id
              when c.c is not null and json_type(c.c) <> 'NULL' then json_extract_string(c.c, '$') end as value
  from cells c
  join obj_rows o using (request_id, file_name, line_no)
  left join best b on json_type(c.c) = 'OBJECT' and b.target_path = json_extract_string(c.c, '$.targetPath')
)
select request_id, file_name, line_no,
       max(value) filter (where pos = -1) as vcf_file_ref,
       coalesce(list(value order by pos) filter (where pos >= 0), []) as index_file_refs
from res group by request_id, file_name, line_no
having bool_and(not is_obj or value is not null)
