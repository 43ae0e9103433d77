"""Graph algorithms for places connected by trips and riders connected by shared phone numbers.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after executor
loss to one step.
"""
