-- Web-editor commits: exact committer name and email of the editor.
SELECT seq,
       coalesce(commit.committer.name = 'WebEditor' AND commit.committer.email = 'noreply@codehost.example', false) AS is_web
FROM commits
