"""DataFrame -> DataFrame transforms: cells, mutation replay, records, samples,
key layouts, manifests, wide tables, feeds and distributed numbering."""
