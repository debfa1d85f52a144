"""End-to-end jobs that read input tables and write results.

Each module has one entry point, ``run``, which writes to a ``Store`` and returns its main result.
Rerunning with the same store resumes the job or overwrites its output, and never duplicates rows. The
``three_stage`` store is tied to one set of inputs; the other jobs pick up changes to their inputs.
"""
