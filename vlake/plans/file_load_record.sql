-- The earliest successful load of each path owns it; directories are all that lie above a file.
with files as (
  select target_path, load_tag, file_id, checksum_md5 from load_history
  where state = 'succeeded' and file_id is not null
  qualify row_number() over (partition by target_path order by load_time, load_tag, file_id, checksum_md5 nulls last) = 1),
parts as (select distinct string_split(target_path, '/') as p from files)
select target_path as full_path, true as is_file_ref, file_id, load_tag, checksum_md5 from files
union all
select distinct array_to_string(p[1:unnest(range(2, len(p)))], '/'), false, null, null, null from parts
