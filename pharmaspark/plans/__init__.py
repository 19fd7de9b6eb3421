"""The jobs: one function per report or pipeline step, each taking the tables folder."""
