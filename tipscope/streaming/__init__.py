"""Keeping tip statistics current while trip files keep arriving."""
