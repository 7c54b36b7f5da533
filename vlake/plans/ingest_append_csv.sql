-- Biosample rows appended by valid CSV append requests.
with lines as (
  select distinct request_id, file_name, line_no, line from landing
  where strategy = 'append' and target_table = 'biosample' and format = 'csv'
),
f as (
  select request_id, file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: case when x = '' then null
              when starts_with(x, '"') then replace(x[2:-2], '""', '"') else x end) as v
  from lines
),
hdr as (select request_id, file_name, len(v) as n from f where line_no = 1),
d as (
  select f.request_id, f.line_no, len(f.v) as n, h.n as hn, f.v[1] as sample_id, f.v[2] as date_s,
         f.v[3] as derived_from, f.v[4] as tissue, f.v[5] as vcf_file_ref, f.v[6] as reads_s
  from f left join hdr h using (request_id, file_name) where f.line_no > 1
),
t as (
  select *, case when regexp_full_match(date_s, '\d{4}-\d{2}-\d{2}') then try_cast(date_s as date) end as date_collected,
         case when regexp_full_match(reads_s, '-?[0-9]+') then try_cast(reads_s as bigint) end as read_count
  from d
),
bad as (
  select distinct request_id from t
  where n <> coalesce(hn, 6) or sample_id is null or date_collected is null
     or (reads_s is not null and read_count is null)
),
unknown as (
  select distinct request_id from t where vcf_file_ref is not null
    and vcf_file_ref not in (select file_id from dir_entry where is_file_ref)
)
select request_id, sample_id, date_collected, derived_from, tissue, vcf_file_ref, read_count,
       cast([] as bigint[]) as person_ids, cast([] as varchar[]) as index_file_refs
from t where request_id not in (select request_id from bad) and request_id not in (select request_id from unknown)
