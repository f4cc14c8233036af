"""Territory balance, overlap detection and realignment."""
