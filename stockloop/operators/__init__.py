"""DataFrame-to-DataFrame transformations.

Monetary values stay in exact decimal types. Operators write only to the shared checkpoint directory.
"""
