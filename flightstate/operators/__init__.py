"""DataFrame-to-DataFrame transformations. None of them reads or writes tables directly.

*Reports* are rows that follow the `flight_states` schema: the feed fields plus `polled_at` and, where order matters,
`state_id`. *Positions* are reports that have an aircraft identifier.
"""
