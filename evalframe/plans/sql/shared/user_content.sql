trim(system_prompt, ${white_space}) || chr(10) || chr(10) || trim(question, ${white_space})
