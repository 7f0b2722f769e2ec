"""DataFrame -> DataFrame building blocks.  None of them triggers an action except the
size checks in ``waymark.operators.joins``, which materialise a small side once."""
