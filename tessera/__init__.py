"""tessera: profiling, text and topic-model jobs as Spark DataFrame plans.

The package turns landing files of ratings, purchases, user profiles and a
film catalogue into typed, de-duplicated tables and reports; tokenizes and
Porter-stems text collections; and fits and applies LDA topic models by
collapsed Gibbs sampling. Every job is a function from DataFrames (or a data
folder) to a lazy DataFrame, so Catalyst plans, prunes and distributes it.

Modules:
    sources    readers for landing lines, text files and encoded corpora
    functions  Column expressions: field parsing, tokens, Porter stems, hashed
               random numbers
    operators  reusable DataFrame operators: profiles, ranking, sketches,
               latest-wins merges, weighted draws, array presentation
    plans      the named jobs, one function per job, and batch merges into
               persistent current tables
    streaming  Structured Streaming versions of the landing jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
