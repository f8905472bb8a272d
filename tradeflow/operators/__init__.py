"""Lazy DataFrame -> DataFrame operators over wide and long trade rows."""
