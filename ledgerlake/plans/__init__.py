"""Composed jobs over stored tables: ingesting feeds into keyed state,
refreshing the revenue mart, the two original runs, replays and exports."""
