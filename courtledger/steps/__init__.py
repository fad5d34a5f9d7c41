"""Individual steps of the refresh pipeline, each runnable on its own against a landing area.

Use them to debug a published value by inspecting intermediate results: how raw strings were parsed,
which rows a join matched, and which rows a rule removed.
"""
