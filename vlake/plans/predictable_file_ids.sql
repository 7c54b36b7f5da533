-- Files whose name-based (version 3) id differs from the current id.
with f as (
  select m.file_id, md5((case when e.path = '/' then '/' || e.name else e.path || '/' || e.name end)
                        || '#' || m.checksum_md5 || '#' || cast(m.size as varchar)) as h
  from file_meta m join dir_entry e on e.file_id = m.file_id and e.is_file_ref
  where m.checksum_md5 is not null and m.checksum_md5 <> ''
),
n as (
  select file_id as old_id,
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-' ||
         substr('89ab', 1 + (instr('0123456789abcdef', substr(h, 17, 1)) - 1) % 4, 1) ||
         substr(h, 18, 3) || '-' || substr(h, 21, 12) as new_id
  from f
)
select old_id, new_id from n where old_id <> new_id
