"""End-to-end jobs and named analyses over a trip dataset folder."""
