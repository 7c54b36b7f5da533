-- Requested target paths already holding a file loaded under another tag.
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
hits as (
  select r.request_id, r.target_path, h.load_time, h.file_id
  from r join load_history h on h.target_path = r.target_path
  where h.state = 'succeeded' and h.file_id is not null
    and (r.load_tag is null or h.load_tag <> r.load_tag)
)
select request_id, target_path, min(file_id) as existing_file_id from hits h
where load_time = (select max(load_time) from hits x
                   where x.request_id = h.request_id and x.target_path = h.target_path)
group by request_id, target_path
