"""sift: PySpark jobs for tagged posts, survey profiling, arm-pose vectors and gripper sensor signals.

Every public operator takes and returns DataFrames (or Columns) so that Catalyst plans the
whole job; the ``plans`` package wires operators to stored tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
