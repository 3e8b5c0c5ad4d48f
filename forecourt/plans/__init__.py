"""Pipeline stages that write data. In order: ``prepare``, ``ingest``, ``build``, ``audit`` and ``export``.

``refresh`` runs them in sequence. Stages share only files and tables, so each can be rerun independently.
"""
