-- The callsign by which a flight is known.
coalesce(translate(
    regexp_replace(callsign, {{outer_space}}, '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
), '')
