"""Ready-made queries over a folder of tables.

Each is a function of a session and that folder (see :class:`tickloom.plans.dataset.Dataset`) that
wires operators and jobs together and returns a DataFrame. Whatever a query writes goes to a fresh
place in the shared folder, never to its input.
"""
