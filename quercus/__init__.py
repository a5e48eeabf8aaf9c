"""quercus: multiway decision trees over categorical tables, built from Spark DataFrame plans.

The package reads declared attribute domains from header ("names") text, validates raw
comma-separated records against them, builds contingency tables, scores attributes by
conditional class entropy, grows ID3-style multiway trees one level per pass over the data,
stores the model as a node table and renders it as an indented report.

Sub-packages:

- ``functions``: column expressions shared by the operators (entropy terms, field splitting,
  banding, node numbering).
- ``sources``: readers and writers: header text, raw data lines, parcel feeds, stored models,
  report files and committed level stores.
- ``operators``: table-level building blocks: melt, counts, scores, routing, node statistics.
- ``plans``: complete jobs composed from the operators, including the tree learner.
- ``streaming``: Structured Streaming versions of the scoring, merge and counting jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
