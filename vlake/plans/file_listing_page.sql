-- Files 101-150 of the largest dataset by full path.
with ds as (select dataset_id from dir_entry group by dataset_id order by count(*) desc, dataset_id limit 1),
f as (
  select file_id, case when path = '/' then '/' || name else path || '/' || name end as full_path,
         size, checksum_md5
  from dir_entry where is_file_ref and dataset_id = (select dataset_id from ds)
),
n as (select row_number() over (order by full_path collate "C", file_id) as position, * from f)
select position::bigint as position, file_id, full_path, size, checksum_md5 from n
where position > 100 and position <= 150
