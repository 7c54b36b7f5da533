-- Min and max of numeric columns of live tables.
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
)
,
lp as (
  select * from person r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'person')
)
select 'biosample' as table_name, 'read_count' as column_name,
       min(read_count)::double as min_value, max(read_count)::double as max_value
from lb where date_collected >= date '2020-01-01'
union all
select 'biosample', 'quality_score', min(quality_score)::double, max(quality_score)::double
from lb where date_collected >= date '2020-01-01'
union all
select 'person', 'year_of_birth', min(year_of_birth)::double, max(year_of_birth)::double from lp
