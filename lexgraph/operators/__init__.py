"""DataFrame operators: corpus, index, graph, rank, search and cell tables."""
