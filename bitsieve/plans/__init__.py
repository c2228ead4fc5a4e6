"""Distributed execution utilities: size checks, checkpoints, salting and routing to filters."""
