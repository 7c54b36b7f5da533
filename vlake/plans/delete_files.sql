-- Entries removed when the files of the largest load are deleted.
with e as (
  select *, case when path = '/' then '/' || name else path || '/' || name end as full_path from dir_entry
),
tag as (select load_tag from e where is_file_ref group by load_tag order by count(*) desc, load_tag limit 1),
gone as (select * from e where is_file_ref and load_tag = (select load_tag from tag)),
rest as (select * from e where file_id not in (select file_id from gone)),
segs as (select dataset_id, string_split(substr(full_path, 2), '/') as parts from gone),
cand as (
  select distinct dataset_id, '/' || array_to_string(parts[1:k], '/') as d
  from segs, range(1, len(parts)) t(k)
),
sure as (
  select * from rest r where not exists
    (select 1 from cand c where c.dataset_id = r.dataset_id and c.d = r.full_path)
),
below as (
  select distinct dataset_id, '/' || array_to_string(parts[1:k], '/') as d
  from (select dataset_id, string_split(substr(full_path, 2), '/') as parts from sure), range(1, len(parts)) t(k)
)
select file_id, full_path, is_file_ref from gone
union all
select e.file_id, e.full_path, e.is_file_ref from e
where not e.is_file_ref
  and exists (select 1 from cand c where c.dataset_id = e.dataset_id and c.d = e.full_path)
  and not exists (select 1 from below b where b.dataset_id = e.dataset_id and b.d = e.full_path)
