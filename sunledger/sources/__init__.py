"""Readers and writers for buffer directories, landed polls, the archive and its auxiliary tables."""
