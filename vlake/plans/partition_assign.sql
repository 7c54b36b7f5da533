-- Integer-range partition bucket of person rows by year of birth (1900..2020 by 10).
select row_id, year_of_birth,
       case when year_of_birth >= 1900 and year_of_birth < 2020
            then cast(floor((year_of_birth - 1900) / 10) as integer) end as bucket
from person
