"""Groups, folder grants and the readers of each document."""
