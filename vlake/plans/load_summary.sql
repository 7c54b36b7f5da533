-- Per load: distinct results by state and whether no file failed.
with d as (select distinct * from load_history)
select load_tag,
       count(*) filter (where state = 'succeeded')::bigint as succeeded,
       count(*) filter (where state = 'failed')::bigint as failed,
       count(*) filter (where state = 'not_tried')::bigint as not_tried,
       count(*)::bigint as total,
       count(*) filter (where state = 'failed') <= 0 as within_budget
from d group by load_tag having count(*) filter (where state = 'running') = 0
