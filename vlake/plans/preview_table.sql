-- Page of filtered live conditions, newest first, with total and filtered counts.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lc as (
  select * from condition_occurrence r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'condition_occurrence')
)
, counts as (
  select count(*)::bigint as total_row_count,
         count(*) filter (where condition_concept_id = 4100057 and condition_status is not null)::bigint
           as filtered_row_count
  from lc
)
select p.row_id, p.condition_occurrence_id, p.person_id, p.condition_start_date, p.condition_status,
       c.total_row_count, c.filtered_row_count
from (select * from lc where condition_concept_id = 4100057 and condition_status is not null
      order by condition_start_date desc, row_id asc limit 30 offset 60) p, counts c
