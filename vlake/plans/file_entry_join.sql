-- File entries with their metadata.
select e.file_id, e.dataset_id,
       case when e.path = '/' then '/' || e.name else e.path || '/' || e.name end as full_path,
       m.mime_type, m.gspath, m.size, m.checksum_md5, m.file_id is not null as meta_found
from dir_entry e left join file_meta m on m.file_id = e.file_id
where e.is_file_ref
