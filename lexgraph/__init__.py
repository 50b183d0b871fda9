"""Wiki search and link analysis on Spark DataFrames.

The package turns XML page dumps into page, word and link tables, builds an
inverted index with its term statistics, ranks pages by their link graph with
PageRank, answers batches (or streams) of keyword queries in rank order, and
maintains versioned wide-column tables such as the grade tables behind the
score report.  Every operator is a function from DataFrames to DataFrames built
from Spark's own expressions, so Catalyst plans it and Tungsten runs it.
"""

__version__ = "0.1.0"
