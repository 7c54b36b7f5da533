-- Staged biosample merge keys repeated in their request or not matching exactly one live row.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lb as (
  select * from biosample r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'biosample')
),
lines as (select distinct request_id, file_name, line_no, line from landing
          where strategy = 'merge' and target_table = 'biosample'),
k as (
  select request_id, json_extract_string(j, '$.sample_id') as sample_id
  from (select request_id, try_cast(line as json) as j from lines)
  where json_type(j) = 'OBJECT' and json_type(j, '$.sample_id') = 'VARCHAR'
),
s as (select request_id, sample_id, count(*) as staged_count from k group by all),
t as (select sample_id, count(*) as target_count from lb group by sample_id)
select s.request_id, s.sample_id, s.staged_count::bigint as staged_count,
       coalesce(t.target_count, 0)::bigint as target_count
from s left join t using (sample_id)
where s.staged_count > 1 or coalesce(t.target_count, 0) <> 1
