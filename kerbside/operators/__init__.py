"""Relational building blocks: unit-key joins and per-key pair counts, group
exclusion, top-k membership, rankings, current-report selection, hot-key
split joins, connected components and stratified sampling."""
