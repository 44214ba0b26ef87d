"""DataFrame-to-DataFrame operators: provenance, parsing, quality rules,
keyed upserts, flattening and audits."""
