-- Every ancestor folder of every requested file target path.
with req as (
  select json_extract_string(line, '$.targetPath') as p from landing
  where strategy = 'file_load' and json_valid(line) and json_type(line::json) = 'OBJECT'
    and json_type(line::json, '$.targetPath') = 'VARCHAR'
),
segs as (select string_split(substr(p, 2), '/') as parts from req)
select distinct case when k = 0 then '/' else '/' || array_to_string(parts[1:k], '/') end as dir_path
from segs, range(0, len(parts)) t(k)
