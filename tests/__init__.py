"""Tests for the library. All custody records built in these tests are synthetic."""
