-- Results 11-35 of the load with the most distinct results.
with d as (select distinct * from load_history),
tag as (select load_tag from d group by load_tag order by count(*) desc, load_tag limit 1),
n as (
  select row_number() over (order by file_id asc nulls first, target_path, state) as position, *
  from d where load_tag = (select load_tag from tag)
)
select position::bigint as position, load_tag, load_time, source_name, target_path, state, file_id,
       checksum_crc32c, checksum_md5, error
from n where position > 10 and position <= 35
