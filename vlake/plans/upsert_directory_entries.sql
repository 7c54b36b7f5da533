-- Placement outcome of each requested file in the directory tree.
with lines as (select distinct * from landing where strategy = 'file_load'),
req as (
  select request_id, load_tag, file_name, line_no,
         json_extract_string(line, '$.targetPath') as target_path,
         json_extract_string(line, '$.md5') as md5
  from lines
  where json_valid(line) and json_type(line::json) = 'OBJECT'
    and json_type(line::json, '$.targetPath') = 'VARCHAR'
)
, r as (select distinct request_id, target_path, load_tag from req),
e as (
  select case when path = '/' then '/' || name else path || '/' || name end as target_path,
         load_tag as e_tag, file_id
  from dir_entry where is_file_ref
),
j as (
  select r.request_id, r.target_path, e.file_id,
         case when e.file_id is null then 2
              when r.load_tag is null or e.e_tag = r.load_tag then 0 else 1 end as rk
  from r left join e on e.target_path = r.target_path
),
best as (
  select *, row_number() over (partition by request_id, target_path order by rk, file_id) as rn from j
)
select request_id, target_path,
       case rk when 2 then 'insert' when 0 then 'existing' else 'conflict' end as outcome,
       file_id as existing_file_id
from best where rn = 1
