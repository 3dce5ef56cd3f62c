"""Tables updated incrementally from streams of movements and custody states.

The warehouse loads some rows years late, so no stream sets a watermark and late data is never
dropped. Each job stores its checkpoint and tables in one folder. When restarted on that folder, it
resumes from the checkpoint, and replaying a batch is idempotent.
"""
