-- Catalog entries per tag.
with e as (
  select list_distinct(list_filter(string_split(p_name, ' '), lambda w: w <> '')) as tags from part
  where p_name is not null
)
select tag, count(*)::bigint as count from (select unnest(tags) as tag from e) group by tag
