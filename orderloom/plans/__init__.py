"""Ready-to-run reports and jobs. Each takes a session and the folder of its input tables, and returns a DataFrame.

A job also takes `output_dir`, the warehouse that it publishes to. Without one it makes a trial run in a scratch
warehouse that lasts until the application ends.

Beside most plans lies a `.sql` file of the same name that states the result in plain DuckDB SQL, without regard to
scale. The tests hold each plan to it.
"""
