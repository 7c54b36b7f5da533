-- Children and grandchildren of /sequencing in the largest dataset.
with ds as (select dataset_id from dir_entry group by dataset_id order by count(*) desc, dataset_id limit 1),
e as (
  select file_id, is_file_ref,
         case when path = '/' then '/' || name else path || '/' || name end as full_path
  from dir_entry where dataset_id = (select dataset_id from ds)
)
select file_id, full_path, is_file_ref,
       cast(length(substr(full_path, 13)) - length(replace(substr(full_path, 13), '/', '')) + 1 as integer) as depth
from e where starts_with(full_path, '/sequencing/') and length(full_path) > 12
  and length(substr(full_path, 13)) - length(replace(substr(full_path, 13), '/', '')) <= 1
