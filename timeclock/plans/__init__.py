"""Pipelines: the operators chained into the loads and recalculations users run.

Each pipeline reads a ``Tables`` set, writes every table it changes to a new
folder, and returns the new set. Inputs are never modified, so a run that
stops part-way leaves them intact and can simply be started again.
"""
