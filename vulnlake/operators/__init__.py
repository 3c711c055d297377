"""Reusable relational operators: latest row per key, effective-dated
lookups, snapshot merges and change feeds, top-k and correlation."""
