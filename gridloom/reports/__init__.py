"""Reports implemented as DataFrame transformations, so they work on both landed and published tables.

Input naming conventions:

- `records`: landed electricity records, including duplicates, with `period` as a string
- `readings`: one row per series and day, with a nullable `value` in MWh
- `loads`: one row per series and day that has a value, in the `gwh` column
- `weather`: one row per parent and day, with the six weather measures
- `days`: loads joined with weather; `marts.select_valid_loads` derives them from a published history
"""
