"""Query plan helpers for parallel, fault-tolerant jobs: checkpoints, salting, ordering, loops."""
