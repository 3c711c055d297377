"""Model adapters used by the scoring, attribution, embedding and
generation stages, and small deterministic stand-ins for each.

The stand-ins exist so that every stage runs end to end without external
weights: they check the data flow and the attribution arithmetic, and they
are not vulnerability detectors or language models. A caller plugs a real
model in by implementing the same methods.
"""
