-- Tags of every catalog entry after adding 'reviewed', 'archived' and removing 'archived', 'bolt'.
with e as (
  select p_partkey as id,
         coalesce(list_distinct(list_filter(string_split(p_name, ' '), lambda w: w <> '')), []) as tags
  from part
)
select id, coalesce(list_sort(list_distinct(list_filter(list_concat(tags, ['reviewed', 'archived']),
                    lambda t: t not in ('archived', 'bolt')))), []) as tags
from e
