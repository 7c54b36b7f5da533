-- First 10 catalog entries matching 'WIDG' with tag 'small', plus totals.
with e as (
  select p_partkey as id, p_name as name, p_type as description,
         coalesce(list_distinct(list_filter(string_split(p_name, ' '), lambda w: w <> '')), []) as tags
  from part
),
m as (
  select * from e
  where (contains(lower(cast(id as varchar)), 'widg') or coalesce(contains(lower(name), 'widg'), false)
         or coalesce(contains(lower(description), 'widg'), false))
    and list_contains(tags, 'small')
),
c as (select (select count(*) from e)::bigint as total, (select count(*) from m)::bigint as filtered_total)
select m.id, m.name, c.total, c.filtered_total
from (select * from m order by name asc nulls last, id limit 10) m, c
