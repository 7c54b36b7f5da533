-- Raw biosample rows with the two added columns read as null and empty.
select row_id, sample_id, cast(null as varchar) as consent_code, cast([] as varchar[]) as aliquot_ids
from biosample
