-- Distinct file requests embedded in combined-ingest rows.
with rows as (
  select distinct request_id, file_name, line_no, line::json as j from landing
  where strategy = 'append' and target_table = 'biosample' and format = 'json'
    and json_valid(line) and json_type(line::json) = 'OBJECT'
),
cells as (
  select request_id, j -> '$.vcf_file_ref' as c from rows
  union all
  select request_id, unnest(from_json(j -> '$.index_file_refs', '["json"]')) from rows
  where json_type(j, '$.index_file_refs') = 'ARRAY'
)
select distinct request_id, json_extract_string(c, '$.sourcePath') as source_path,
       json_extract_string(c, '$.targetPath') as target_path,
       json_extract_string(c, '$.mimeType') as mime_type,
       json_extract_string(c, '$.description') as description
from cells where json_type(c) = 'OBJECT'
